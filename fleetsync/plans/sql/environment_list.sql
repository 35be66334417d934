SELECT env_pos, environment FROM environments WHERE environment IS NOT NULL
