-- The wide extract for the panel series, NaN as NULL.
SELECT economy, series, CASE WHEN isnan(YR2000) THEN NULL ELSE YR2000 END AS YR2000, CASE WHEN isnan(YR2001) THEN NULL ELSE YR2001 END AS YR2001, CASE WHEN isnan(YR2002) THEN NULL ELSE YR2002 END AS YR2002, CASE WHEN isnan(YR2003) THEN NULL ELSE YR2003 END AS YR2003, CASE WHEN isnan(YR2004) THEN NULL ELSE YR2004 END AS YR2004, CASE WHEN isnan(YR2005) THEN NULL ELSE YR2005 END AS YR2005, CASE WHEN isnan(YR2006) THEN NULL ELSE YR2006 END AS YR2006, CASE WHEN isnan(YR2007) THEN NULL ELSE YR2007 END AS YR2007, CASE WHEN isnan(YR2008) THEN NULL ELSE YR2008 END AS YR2008, CASE WHEN isnan(YR2009) THEN NULL ELSE YR2009 END AS YR2009, CASE WHEN isnan(YR2010) THEN NULL ELSE YR2010 END AS YR2010, CASE WHEN isnan(YR2011) THEN NULL ELSE YR2011 END AS YR2011, CASE WHEN isnan(YR2012) THEN NULL ELSE YR2012 END AS YR2012, CASE WHEN isnan(YR2013) THEN NULL ELSE YR2013 END AS YR2013, CASE WHEN isnan(YR2014) THEN NULL ELSE YR2014 END AS YR2014, CASE WHEN isnan(YR2015) THEN NULL ELSE YR2015 END AS YR2015, CASE WHEN isnan(YR2016) THEN NULL ELSE YR2016 END AS YR2016, CASE WHEN isnan(YR2017) THEN NULL ELSE YR2017 END AS YR2017, CASE WHEN isnan(YR2018) THEN NULL ELSE YR2018 END AS YR2018, CASE WHEN isnan(YR2019) THEN NULL ELSE YR2019 END AS YR2019, CASE WHEN isnan(YR2020) THEN NULL ELSE YR2020 END AS YR2020
FROM indicator_extract WHERE series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
