list_concat(
    [platform, genre],
    [if(x = floor(x), printf('%.0f', x), x::VARCHAR) FOR x IN [critic_score, user_score, year_of_release]],
    [publisher]
)
