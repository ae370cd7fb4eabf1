-- The listed ids that name an item only once they are trimmed, narrowed and in upper case.
-- uses: scan_blacklist_json
SELECT source, qid, meant_qid, count(*) AS entries
FROM (
    SELECT *, upper(regexp_replace(array_to_string([
        CASE WHEN regexp_matches(letter, '[０-９Ａ-Ｚａ-ｚ]')
             THEN chr(unicode(letter) - 65248) ELSE letter END
        FOR letter IN string_split(qid, '')
    ], ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS meant_qid
    FROM (
        SELECT 'usage' AS source, qid FROM usage_snapshots
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM usage_snapshots)
        UNION ALL SELECT 'blacklist', qid FROM scan_blacklist_json
        UNION ALL SELECT 'legacy', qid FROM legacy_protections
    )
)
WHERE qid NOT IN (SELECT qid FROM item_pages) AND meant_qid IN (SELECT qid FROM item_pages)
GROUP BY source, qid, meant_qid
