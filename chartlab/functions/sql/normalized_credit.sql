-- Expression: raw_artist with single spaces, " & " between its artists and no member list.
raw_artist
    .regexp_replace('[\t-\r\x1c-\x20\x85\p{Z}]+$', '')
    .regexp_replace(':[^\n]*$', '')
    .regexp_replace('[Ff]eaturing|[Ff]eat\.?|[Ww]ith|[&,/]', ' & ', 'g')
    .regexp_replace('([a-z])([A-Z][a-z]+)', '\1/\2', 'g')
    .replace('/And', ' And')
    .replace('/', '')
    .regexp_replace('[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')
    .trim(' ')
