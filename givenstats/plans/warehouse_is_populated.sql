SELECT count(*) > 0 AS populated FROM name_codes
