-- Whether each legacy entry names the item's newest protect event.
-- uses: latest_legacy, latest_protect_event
SELECT qid, listed.log_id AS listed_log_id, admin_name AS listed_admin,
       logged.log_id AS event_log_id, username AS event_username,
       coalesce(listed.log_id = logged.log_id AND admin_name = username, false) AS verified
FROM latest_legacy AS listed LEFT JOIN latest_protect_event AS logged USING (qid)
