-- The distinct rows of the feed; sale_time is null where the time is unusable.
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(
            sold_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND sold_at NOT LIKE '0000%'
         THEN try_cast(sold_at AS TIMESTAMP) END AS sale_time
FROM transaction_feed
