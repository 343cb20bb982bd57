WITH $tuned
SELECT DISTINCT turn, $factors[turn] AS factor, penalty, cv_rmse, is_best FROM tuned
