-- Respondents under 40 per trimmed country, over the survey table as stored.
SELECT trim(Country) AS Country, count(*) AS count
FROM survey_responses WHERE Age < 40
GROUP BY 1
