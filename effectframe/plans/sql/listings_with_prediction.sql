WITH $plain_fit
SELECT history.*, prediction FROM history JOIN fitted USING (row_id)
