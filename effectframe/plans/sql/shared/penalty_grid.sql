(SELECT range::INT AS penalty_step, range / 4 AS penalty FROM range(41))
