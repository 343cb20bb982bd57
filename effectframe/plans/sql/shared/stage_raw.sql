SELECT * EXCLUDE (numbers) REPLACE (
    numbers[1] AS year_of_release,
    round_even(numbers[2], 0) + 0 AS user_score,
    round_even(critic_score::DOUBLE, 0) AS critic_score,
    critic_count::DOUBLE AS critic_count,
    user_count::DOUBLE AS user_count
), $tier AS sales_rank
FROM (SELECT *, [$number_of_text FOR text IN [year_of_release, user_score]] AS numbers FROM ($finite_raw))
WHERE name IS NOT NULL
