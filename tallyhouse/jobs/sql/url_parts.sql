SELECT visit_id,
       page_url.replace('android-app://', '').replace('http://', '').replace('https://', '')
           .regexp_split_to_array('[/?]')[1] AS page_host,
       CASE WHEN contains(bare, '/') THEN string_split(bare[position('/' IN bare) + 1:], '?')[1]
            WHEN contains(bare, '?') THEN '' ELSE bare END AS page_path,
       referrer_url.replace('android-app://', '').replace('http://', '').replace('https://', '')
           .regexp_split_to_array('[/?]')[1] AS referrer_host,
       nullif(regexp_extract(page_url, '(?s)utm_source=(.*?)(&|utm_source=|$)', 1), '')
           AS utm_source,
       nullif(regexp_extract(page_url, '(?s)utm_medium=(.*?)(&|utm_medium=|$)', 1), '')
           AS utm_medium,
       nullif(regexp_extract(page_url, '(?s)utm_campaign=(.*?)(&|utm_campaign=|$)', 1), '')
           AS utm_campaign
FROM (SELECT DISTINCT *, page_url.replace('http://', '').replace('https://', '') AS bare
      FROM web_visits)
