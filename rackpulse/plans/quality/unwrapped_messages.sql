-- Topic records decoded after an array around the payload is removed.
-- uses: unwrapped_records as topic_messages, messages
SELECT * FROM messages
