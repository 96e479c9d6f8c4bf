-- The column page without fragment, scheme, www and trailing slashes.
rtrim(regexp_extract(page, '^(?:https?://)?(?:www\.)?([^#]*)', 1), '/')
