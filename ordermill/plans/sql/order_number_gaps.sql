SELECT lag(number) OVER (ORDER BY number) + 1 AS gap_start,
       number - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count
FROM (SELECT DISTINCT number FROM stored_orders WHERE number IS NOT NULL)
QUALIFY missing_count > 0
