SELECT request_id, max(source) AS source, max(kind) AS kind, max(city) AS city,
       max(run_ts) AS run_ts, count(*) AS copies
FROM raw_payloads GROUP BY request_id HAVING count(*) > 1
