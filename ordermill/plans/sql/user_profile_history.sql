WITH instants AS (
    SELECT user_id, processed_at,
           struct_pack(customer_locale, buyer_accepts_marketing, contact_email, phone) AS profile
    FROM kept_orders
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, processed_at ORDER BY arrival) = 1
), starts AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY user_id) AS orders
    FROM instants
    WINDOW history AS (PARTITION BY user_id ORDER BY processed_at)
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER history
)
SELECT user_id, row_number() OVER history AS version_no, profile.*,
       processed_at AS valid_from, lead(processed_at) OVER history AS valid_to,
       coalesce(lead(place) OVER history, orders + 1) - place AS order_count
FROM starts
WINDOW history AS (PARTITION BY user_id ORDER BY processed_at)
