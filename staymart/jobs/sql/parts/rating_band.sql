CASE
    WHEN rating_overall >= 4.5 THEN 'Excellent (4.5–5.0)'
    WHEN rating_overall >= 4.0 THEN 'Good (4.0–4.49)'
    WHEN rating_overall >= 3.0 THEN 'Average (3.0–3.99)'
    WHEN rating_overall < 3.0 THEN 'Low (<3.0)'
    ELSE 'Unrated'
END
