-- uses: message_log
SELECT * FROM message_log WHERE sent_at <= '2023-08-02 12:00:00'
