-- Term lists read back from the written term-line folder (order of rows is free).
SELECT terms FROM ({{extract_terms}})
