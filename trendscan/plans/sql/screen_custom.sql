-- The eight trend rules written as a custom screen select the trend screen's codes.
SELECT dt, code FROM (@@trend_screen@@) t
