-- The quarantine with each well-formed payload as JSON.
SELECT *, CASE WHEN json_valid(raw_record) THEN raw_record::JSON END AS payload FROM stored_quarantine
