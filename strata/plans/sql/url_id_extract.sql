-- Second-to-last slash-separated piece of each distinct requested URL.
SELECT request_url, split_part(request_url, '/', len(string_split(request_url, '/')) - 1) AS resource_id
FROM (SELECT DISTINCT request_url FROM api_responses)
