-- Best translation catalogue per language code: exact match, else the language's only catalogue
-- (English never falls back); catalogues de_DE, fr_FR, pt_BR, pt_PT, zh_CN, en_GB, ja, uk.
WITH cats AS (SELECT unnest(['de_DE', 'fr_FR', 'pt_BR', 'pt_PT', 'zh_CN', 'en_GB', 'ja', 'uk']) AS catalogue),
only_one AS (
  SELECT lower(split_part(catalogue, '_', 1)) AS lang, min(catalogue) AS only_cat
  FROM cats GROUP BY 1 HAVING count(*) = 1),
l AS (
  SELECT shop_id, language_id, code, replace(trim(code), '-', '_') AS norm FROM languages),
v AS (
  SELECT *, CASE WHEN regexp_full_match(norm, '[A-Za-z]{2,3}(_[A-Za-z0-9]{2,4})?') THEN lower(norm) END AS norm_l
  FROM l)
SELECT v.shop_id, v.language_id, v.code,
       CASE WHEN v.norm_l IS NOT NULL THEN coalesce(
         (SELECT min(c.catalogue) FROM cats c WHERE lower(c.catalogue) = v.norm_l),
         CASE WHEN split_part(v.norm_l, '_', 1) <> 'en'
              THEN (SELECT o.only_cat FROM only_one o WHERE o.lang = split_part(v.norm_l, '_', 1)) END) END AS catalogue
FROM v
