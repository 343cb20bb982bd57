['platform', 'genre', 'critic_score', 'user_score', 'year_of_release', 'publisher']
