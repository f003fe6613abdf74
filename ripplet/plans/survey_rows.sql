-- Survey rows as read back from the CSV export: trimmed strings, empty as null.
SELECT try_strptime(trim(Timestamp), '%Y-%m-%d %H:%M:%S') AS Timestamp,
       CAST(Age AS INTEGER) AS Age,
       nullif(trim(Gender), '') AS Gender, nullif(trim(Country), '') AS Country,
       nullif(trim(state), '') AS state, nullif(trim(self_employed), '') AS self_employed,
       nullif(trim(family_history), '') AS family_history, nullif(trim(treatment), '') AS treatment,
       nullif(trim(work_interfere), '') AS work_interfere, nullif(trim(no_employees), '') AS no_employees,
       nullif(trim(remote_work), '') AS remote_work, nullif(trim(tech_company), '') AS tech_company,
       nullif(trim(benefits), '') AS benefits, nullif(trim(comments), '') AS comments
FROM survey_responses
