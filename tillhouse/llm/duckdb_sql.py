"""DuckDB statements with which the tests compare the queries."""

# Holds for pages that mark their article with the element of that name and keep nothing else inside it.
ARTICLE_ELEMENTS = r"""
WITH stripped AS (
    SELECT page_id, url,
           coalesce(html, '').regexp_extract('(?s)<article>(.*)</article>', 1)
               .regexp_replace('</?b>', '', 'g').regexp_replace('<[^>]*>', ' ', 'g')
               .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').regexp_replace('&amp;?', '&', 'g')
               .regexp_replace('\s+', ' ', 'g').trim() AS text
    FROM pages
)
SELECT *, length(text) AS n_chars FROM stripped
"""
