SELECT
    company_key, name, class_code, class_level,
    string_split(name1, '(')[1] AS class1,
    string_split(name2, '(')[1] AS class2,
    string_split(name3, '(')[1] AS class3,
    CASE WHEN class_level <> '소분류' THEN string_split(name4, '(')[1] END AS class4,
    CASE WHEN class_level = '세세분류' THEN string_split(name5, '(')[1] END AS class5
FROM active_companies
JOIN first_corporations USING (company_key)
LEFT JOIN industry_classes ON class_code = CASE class_level WHEN '소분류' THEN code3 WHEN '세분류' THEN code4 ELSE code5 END
WHERE class_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY code5) = 1
