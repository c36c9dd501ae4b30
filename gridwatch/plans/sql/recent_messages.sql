, ranked AS (
  SELECT chat_id, seq, ts_ms, body.mid AS mid,
         CAST(row_number() OVER (PARTITION BY chat_id ORDER BY ts_ms DESC, seq DESC) AS BIGINT) AS rank
  FROM chat_messages
)
SELECT chat_id, seq, ts_ms, mid, rank FROM ranked WHERE rank <= 100
