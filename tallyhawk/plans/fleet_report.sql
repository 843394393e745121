-- The formatted report, ten rows per fleet snapshot merchant.
SELECT * FROM {{report_rows}} AS r
