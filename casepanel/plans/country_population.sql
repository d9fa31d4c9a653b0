SELECT country, iso3, population FROM country_lookup WHERE province IS NULL
