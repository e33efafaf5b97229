-- The payload each SENDING message's channel sends.
WITH b AS (SELECT *, regexp_replace(recipient, '[^0-9]', '', 'g') AS digits FROM outbox WHERE status = 'SENDING')
SELECT id, channel,
       CASE channel WHEN 'console' THEN recipient || ': ' || body
                    WHEN 'webhook' THEN to_json({'to': recipient, 'text': body})::VARCHAR
                    WHEN 'whatsapp' THEN to_json({'chatId': CASE WHEN length(digits) = 10 THEN '91' || digits ELSE digits END
                                                  || '@c.us', 'message': body})::VARCHAR END AS payload
FROM b
