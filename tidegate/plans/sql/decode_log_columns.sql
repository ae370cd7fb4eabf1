-- Every log row, decoded.
-- uses: load_audit_log
SELECT * FROM load_audit_log
