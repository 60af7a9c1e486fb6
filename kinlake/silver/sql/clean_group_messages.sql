SELECT *
FROM group_messages
WHERE group_id <> '' AND user_id <> '' AND message_id <> ''
    AND regexp_matches(content, '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]')
