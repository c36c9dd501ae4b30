SELECT feed_id, poll_id, anomalies, (initialized AND anomalies > 15) AS gate_on FROM first_gate
