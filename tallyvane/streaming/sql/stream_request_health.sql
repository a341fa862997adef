-- The outcomes of the calls per feed and UTC hour.
-- uses: decoded_responses
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (status = 'ok') AS ok_calls,
       count(*) FILTER (error_text IN (
           'specified statement was not found for company',
           'no share price data found for company',
           'no share classes found for company')) AS no_data_calls,
       calls - ok_calls - no_data_calls AS failed_calls,
       failed_calls >= 3 AND failed_calls * 5 > calls AS alert
FROM decoded_responses
WHERE feed IN ('statement', 'price')
GROUP BY feed, hour_start
