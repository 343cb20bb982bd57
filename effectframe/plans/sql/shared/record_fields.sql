fields[1] AS name, fields[2] AS platform, fields[3] AS year_of_release, fields[4] AS genre, fields[5] AS publisher,
numbers[6] AS na_sales, numbers[7] AS eu_sales, numbers[8] AS jp_sales, numbers[9] AS other_sales,
numbers[10] AS global_sales, numbers[11] AS critic_score, numbers[12] AS critic_count, fields[13] AS user_score,
numbers[14] AS user_count
