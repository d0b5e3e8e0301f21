-- The factors of each named group, taken from the range with which its name starts.
SELECT factor_group, unnest(generate_series(bounds[1]::INT, bounds[-1]::INT)) AS factor
FROM (
    SELECT factor_group, regexp_extract_all(factor_group, '[0-9]+') AS bounds
    FROM unnest([
        '1-7 value', '8 growth', '9-23 volatility', '24-28 growth', '29 value', '30-31 commodities',
        '32-33 fixed income', '34-41 fixed income', '42 volatility', '43-53 index', '54-56 fixed income', '57-63 macro',
        '64-68 value', '70-72 volatility', '73-78 commodities', '79-88 sector']) AS g(factor_group))
