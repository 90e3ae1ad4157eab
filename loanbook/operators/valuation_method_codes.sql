-- The valuation-code lookup as the checks use it.
SELECT valuation_code, valuation_description FROM valuation_method_lookup
