SELECT *, CASE WHEN json_valid(body) THEN body END AS document
FROM api_responses
