-- The decoded records without a fault, repeats included.
-- uses: messages
SELECT * FROM messages WHERE reason IS NULL
