-- The terms that the other statements build on.
WITH feed_values AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(source_file, '/', -1), '\d{4}-\d\d-\d\d\.json')
                 AND split_part(source_file, '/', -1) >= '0001'
                THEN try_cast(split_part(source_file, '/', -1)[1:10] AS DATE) END AS file_date,
           [total_price, subtotal_price, total_tax, total_discounts, total_line_items_price]
               AS money_texts,
           list_transform(money_texts, lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN try_cast(trim(text) AS DECIMAL(18, 2)) END) AS amounts,
           [processed_at, created_at, updated_at, closed_at, cancelled_at] AS time_texts,
           list_transform(time_texts, lambda text:
               CASE WHEN text[20:] = 'Z' THEN 0
                    WHEN regexp_full_match(text[20:], '[+-]\d\d:?[0-5]\d')
                    THEN (text[20] || '1')::INT * (60 * text[21:22]::INT + text[-2:]::INT) END)
               AS offsets,
           list_transform(time_texts, lambda text, i:
               CASE WHEN regexp_full_match(text[1:19], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                     AND text >= '0001' AND abs(offsets[i]) <= 18 * 60
                    THEN try_strptime(text[1:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(offsets[i]) END)
               AS instants
    FROM order_feed
), feed_checked AS (
    SELECT *,
           coalesce(list_count(list_transform(line_items, lambda line: line.id)) < len(line_items),
                    false) AS lacks_line_id,
           file_date IS NOT NULL AND id IS NOT NULL AND processed_at IS NOT NULL
               AND total_price IS NOT NULL AND line_items IS NOT NULL AND NOT lacks_line_id
               AND list_count(amounts) = list_count(money_texts)
               AND list_count(instants) = list_count(time_texts) AS is_valid
    FROM feed_values
), valid_copies AS (
    SELECT * EXCLUDE (money_texts, amounts, time_texts, offsets, instants) REPLACE (
               amounts[1] AS total_price, amounts[2] AS subtotal_price, amounts[3] AS total_tax,
               amounts[4] AS total_discounts, amounts[5] AS total_line_items_price,
               instants[1] AS processed_at, instants[2] AS created_at, instants[3] AS updated_at,
               instants[4] AS closed_at, instants[5] AS cancelled_at),
           id AS order_id,
           strftime(file_date, '%Y_%m') AS order_month,
           time_texts[1][1:10]::DATE AS local_date,
           len(line_items) AS line_item_total,
           coalesce(list_sum(list_transform(line_items, lambda line: line.quantity)), 0)::BIGINT
               AS units,
           row_number() OVER (ORDER BY batch_no, file_id, order_pos) AS arrival
    FROM feed_checked
    WHERE is_valid
), first_copies AS (
    SELECT * FROM valid_copies QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
), kept_orders AS (
    SELECT * FROM valid_copies
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, file_id, order_pos DESC) = 1
), new_orders AS (
    SELECT * FROM kept_orders ANTI JOIN stored_orders USING (order_id)
), line_entries AS (
    SELECT batch_no, file_id, order_pos, arrival, order_id, user_id, line_pos,
           line.id AS line_item_id, line.variant_id, line.product_id, line.quantity
    FROM (SELECT batch_no, file_id, order_pos, arrival, order_id, user_id,
                 unnest(line_items) AS line, generate_subscripts(line_items, 1) - 1 AS line_pos
          FROM valid_copies)
), kept_lines AS (
    SELECT * FROM line_entries SEMI JOIN kept_orders USING (arrival)
    QUALIFY row_number() OVER (
        PARTITION BY line_item_id ORDER BY batch_no, file_id, order_pos DESC, line_pos DESC) = 1
), new_lines AS (
    SELECT * FROM line_entries
    SEMI JOIN new_orders USING (arrival)
    ANTI JOIN stored_line_items USING (line_item_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_item_id ORDER BY batch_no, file_id, order_pos DESC, line_pos DESC) = 1
), summed_users AS (
    SELECT scope, user_id, customer_locale, buyer_accepts_marketing, contact_email, phone,
           count(*) OVER buyer AS total_orders,
           (sum(total_price) OVER buyer)::DECIMAL(28, 2) AS total_spend,
           min(processed_at) OVER buyer AS min_processed_at,
           processed_at AS max_processed_at,
           (epoch_us(max_processed_at) - epoch_us(min_processed_at)) // 86400000000 + 1
               AS total_days
    FROM (SELECT 'all' AS scope, * FROM kept_orders UNION ALL SELECT 'new', * FROM new_orders)
    WINDOW buyer AS (PARTITION BY scope, user_id)
    QUALIFY row_number() OVER (PARTITION BY scope, user_id ORDER BY processed_at DESC, arrival) = 1
), feed_users AS (
    SELECT * EXCLUDE (scope) FROM summed_users WHERE scope = 'all'
), delivered_users AS (
    SELECT * EXCLUDE (scope) FROM summed_users WHERE scope = 'new'
), users_on_record AS (
    SELECT * REPLACE (make_timestamp(epoch_us(min_processed_at)) AS min_processed_at,
                      make_timestamp(epoch_us(max_processed_at)) AS max_processed_at)
    FROM stored_users
), merged_users AS (
    SELECT user_id, customer_locale, buyer_accepts_marketing, contact_email, phone,
           (sum(total_orders) OVER buyer)::BIGINT AS total_orders,
           (sum(total_spend) OVER buyer)::DECIMAL(28, 2) AS total_spend,
           min(min_processed_at) OVER buyer AS min_processed_at,
           max_processed_at,
           (epoch_us(max_processed_at) - epoch_us(min(min_processed_at) OVER buyer))
               // 86400000000 + 1 AS total_days,
           CASE WHEN count(*) OVER buyer = 2 THEN 'updated'
                WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
    FROM (SELECT *, false AS is_new FROM users_on_record
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM delivered_users)
    WINDOW buyer AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY max_processed_at DESC NULLS LAST, is_new) = 1
), distinct_orders AS (
    SELECT * REPLACE (make_timestamp(epoch_us(processed_at)) AS processed_at,
                      make_timestamp(epoch_us(updated_at)) AS updated_at,
                      make_timestamp(epoch_us(closed_at)) AS closed_at,
                      make_timestamp(epoch_us(cancelled_at)) AS cancelled_at)
    FROM stored_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id) = 1
), buyer_orders AS (
    SELECT * FROM distinct_orders WHERE user_id IS NOT NULL AND processed_at IS NOT NULL
), distinct_lines AS (
    SELECT * FROM stored_line_items
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY file_id) = 1
), alphabet AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS small_letters
)
