-- Topic records without the brackets around a payload that is an array.
SELECT * REPLACE (
    regexp_replace(payload, '(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$', '\1') AS payload)
FROM topic_messages
