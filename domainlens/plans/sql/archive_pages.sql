SELECT domain, arg_min(capture_id, (fetched_at, capture_id)) AS capture_id, arg_min(url, (fetched_at, capture_id)) AS url,
       min(fetched_at) AS fetched_at, arg_min(body, (fetched_at, capture_id)) AS html
FROM http_responses
WHERE status = 200 AND (url = 'https://' || domain || '/pricing' OR url = 'https://' || domain || '/price-plan')
GROUP BY domain
