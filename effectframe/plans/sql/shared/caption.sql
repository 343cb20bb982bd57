'It has an RMSE score of: ' || rtrim(rtrim(printf('%.5e', rmse)::DECIMAL(38, 20)::VARCHAR, '0'), '.')
