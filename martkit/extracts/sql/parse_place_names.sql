WITH regions(name, countries) AS (VALUES
    ('Europe', ['Germany', 'France', 'Spain', 'Italy', 'Netherlands', 'Poland', 'Portugal', 'Austria', 'Belgium',
                'Ireland', 'United Kingdom', 'Greece', 'Czech Republic', 'Sweden', 'Norway', 'Denmark', 'Finland',
                'Switzerland', 'Croatia', 'Hungary', 'Romania', 'Iceland', 'Turkey']),
    ('North America', ['United States', 'Canada', 'Mexico']),
    ('South America', ['Brazil', 'Argentina', 'Colombia', 'Chile', 'Peru']),
    ('Asia', ['Japan', 'Thailand', 'Indonesia', 'Vietnam', 'India', 'China', 'South Korea', 'Singapore', 'Malaysia',
              'Philippines', 'Taiwan']),
    ('Oceania', ['Australia', 'New Zealand']),
    ('Africa', ['Egypt', 'South Africa', 'Morocco', 'Kenya', 'Ethiopia', 'Tanzania']),
    ('Middle East', ['UAE', 'Israel', 'Jordan', 'Saudi Arabia', 'Qatar'])
)
SELECT user_id, pieces[1] AS city, if(len(pieces) > 1, array_to_string(pieces[2:], ', '), 'Unknown') AS country,
       ifnull(name, 'Other') AS continent
FROM (SELECT user_id, string_split(company_location, ', ') AS pieces FROM supplier_accounts)
LEFT JOIN regions ON len(pieces) > 1 AND list_contains(countries, pieces[-1])
