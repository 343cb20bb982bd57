coalesce(sum(if(is_train, y - prediction, 0)) OVER level / nullif(level_rows + penalty, 0), 0)
