-- uses: stream_expire_sessions(message_log=messages_until_now)
SELECT *, expires_at >= '2023-08-02 12:00:00' AS is_live FROM stream_expire_sessions
