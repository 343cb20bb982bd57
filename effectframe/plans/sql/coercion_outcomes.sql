WITH $loaded
SELECT column_name, text AS raw_text, count(*) AS n_rows, $number_of_text AS parsed,
       if(column_name = 'user_score', round_even(parsed, 0), parsed) AS staged,
       parsed IS NULL AND trim(text, ' ') != '' AS is_lost
FROM loaded UNPIVOT (text FOR column_name IN (year_of_release, user_score))
GROUP BY column_name, text
