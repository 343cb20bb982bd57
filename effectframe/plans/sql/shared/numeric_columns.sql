year_of_release, $sales_columns, critic_score, critic_count, user_score, user_count
