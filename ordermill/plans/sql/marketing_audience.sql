WITH addressed AS (
    SELECT *, translate(trim(contact_email, ' '), capitals, small_letters) AS address
    FROM kept_orders, alphabet
)
SELECT address, customer_locale, processed_at AS consent_at,
       count(*) OVER (PARTITION BY address) AS total_orders,
       (sum(total_price) OVER (PARTITION BY address))::DECIMAL(28, 2) AS total_spend
FROM addressed
WHERE address <> ''
QUALIFY row_number() OVER (PARTITION BY address ORDER BY processed_at DESC, arrival) = 1
    AND buyer_accepts_marketing
