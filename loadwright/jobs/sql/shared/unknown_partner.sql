-- Whether a partner number is given and absent from the master data.
($1 IS NOT NULL AND $1 NOT IN (SELECT partner_no FROM partners WHERE partner_no IS NOT NULL))
