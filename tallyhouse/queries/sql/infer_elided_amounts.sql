-- uses: balanced_legs
SELECT * EXCLUDE (edited) FROM balanced_legs WHERE NOT edited
