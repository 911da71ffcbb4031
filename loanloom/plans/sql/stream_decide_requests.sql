SELECT request_id, item_no, received_at, accepted, reasons, prediction, probability, risk_level, recommendation
FROM ({{validate_requests}})
JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
LEFT JOIN ({{decide_requests}}) USING (request_id, item_no)
