SELECT DISTINCT date, country, entity, tests_performed FROM daily_tests
