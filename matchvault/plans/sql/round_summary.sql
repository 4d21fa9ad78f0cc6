SELECT * EXCLUDE (first_end) FROM attacks
