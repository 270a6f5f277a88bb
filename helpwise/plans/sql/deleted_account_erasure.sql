SELECT ts, uid, eid, type, src_file, line_no FROM faq_events e
WHERE uid IS NULL OR NOT regexp_full_match(uid, 'u_[0-9a-f]{16}') OR EXISTS (SELECT 1 FROM site_users u WHERE u.uid = e.uid)
