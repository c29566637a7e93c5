-- include: line_stages
SELECT line_id, qa_status, issues, confidence_score FROM flagged
