SELECT file_name, count(*) AS delivery_count, count(DISTINCT content) AS version_count,
       min(workbook_id) AS first_workbook_id, max(workbook_id) AS last_workbook_id
FROM workbooks
GROUP BY file_name
HAVING delivery_count > 1
