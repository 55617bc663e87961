-- Extract keys arriving more than once and whether their copies agree on every year.
SELECT economy, series, count(*) AS copies, (count(CASE WHEN isnan(YR2000) THEN NULL ELSE YR2000 END) = 0 OR (count(CASE WHEN isnan(YR2000) THEN NULL ELSE YR2000 END) = count(*) AND min(CASE WHEN isnan(YR2000) THEN NULL ELSE YR2000 END) = max(CASE WHEN isnan(YR2000) THEN NULL ELSE YR2000 END))) AND (count(CASE WHEN isnan(YR2001) THEN NULL ELSE YR2001 END) = 0 OR (count(CASE WHEN isnan(YR2001) THEN NULL ELSE YR2001 END) = count(*) AND min(CASE WHEN isnan(YR2001) THEN NULL ELSE YR2001 END) = max(CASE WHEN isnan(YR2001) THEN NULL ELSE YR2001 END))) AND (count(CASE WHEN isnan(YR2002) THEN NULL ELSE YR2002 END) = 0 OR (count(CASE WHEN isnan(YR2002) THEN NULL ELSE YR2002 END) = count(*) AND min(CASE WHEN isnan(YR2002) THEN NULL ELSE YR2002 END) = max(CASE WHEN isnan(YR2002) THEN NULL ELSE YR2002 END))) AND (count(CASE WHEN isnan(YR2003) THEN NULL ELSE YR2003 END) = 0 OR (count(CASE WHEN isnan(YR2003) THEN NULL ELSE YR2003 END) = count(*) AND min(CASE WHEN isnan(YR2003) THEN NULL ELSE YR2003 END) = max(CASE WHEN isnan(YR2003) THEN NULL ELSE YR2003 END))) AND (count(CASE WHEN isnan(YR2004) THEN NULL ELSE YR2004 END) = 0 OR (count(CASE WHEN isnan(YR2004) THEN NULL ELSE YR2004 END) = count(*) AND min(CASE WHEN isnan(YR2004) THEN NULL ELSE YR2004 END) = max(CASE WHEN isnan(YR2004) THEN NULL ELSE YR2004 END))) AND (count(CASE WHEN isnan(YR2005) THEN NULL ELSE YR2005 END) = 0 OR (count(CASE WHEN isnan(YR2005) THEN NULL ELSE YR2005 END) = count(*) AND min(CASE WHEN isnan(YR2005) THEN NULL ELSE YR2005 END) = max(CASE WHEN isnan(YR2005) THEN NULL ELSE YR2005 END))) AND (count(CASE WHEN isnan(YR2006) THEN NULL ELSE YR2006 END) = 0 OR (count(CASE WHEN isnan(YR2006) THEN NULL ELSE YR2006 END) = count(*) AND min(CASE WHEN isnan(YR2006) THEN NULL ELSE YR2006 END) = max(CASE WHEN isnan(YR2006) THEN NULL ELSE YR2006 END))) AND (count(CASE WHEN isnan(YR2007) THEN NULL ELSE YR2007 END) = 0 OR (count(CASE WHEN isnan(YR2007) THEN NULL ELSE YR2007 END) = count(*) AND min(CASE WHEN isnan(YR2007) THEN NULL ELSE YR2007 END) = max(CASE WHEN isnan(YR2007) THEN NULL ELSE YR2007 END))) AND (count(CASE WHEN isnan(YR2008) THEN NULL ELSE YR2008 END) = 0 OR (count(CASE WHEN isnan(YR2008) THEN NULL ELSE YR2008 END) = count(*) AND min(CASE WHEN isnan(YR2008) THEN NULL ELSE YR2008 END) = max(CASE WHEN isnan(YR2008) THEN NULL ELSE YR2008 END))) AND (count(CASE WHEN isnan(YR2009) THEN NULL ELSE YR2009 END) = 0 OR (count(CASE WHEN isnan(YR2009) THEN NULL ELSE YR2009 END) = count(*) AND min(CASE WHEN isnan(YR2009) THEN NULL ELSE YR2009 END) = max(CASE WHEN isnan(YR2009) THEN NULL ELSE YR2009 END))) AND (count(CASE WHEN isnan(YR2010) THEN NULL ELSE YR2010 END) = 0 OR (count(CASE WHEN isnan(YR2010) THEN NULL ELSE YR2010 END) = count(*) AND min(CASE WHEN isnan(YR2010) THEN NULL ELSE YR2010 END) = max(CASE WHEN isnan(YR2010) THEN NULL ELSE YR2010 END))) AND (count(CASE WHEN isnan(YR2011) THEN NULL ELSE YR2011 END) = 0 OR (count(CASE WHEN isnan(YR2011) THEN NULL ELSE YR2011 END) = count(*) AND min(CASE WHEN isnan(YR2011) THEN NULL ELSE YR2011 END) = max(CASE WHEN isnan(YR2011) THEN NULL ELSE YR2011 END))) AND (count(CASE WHEN isnan(YR2012) THEN NULL ELSE YR2012 END) = 0 OR (count(CASE WHEN isnan(YR2012) THEN NULL ELSE YR2012 END) = count(*) AND min(CASE WHEN isnan(YR2012) THEN NULL ELSE YR2012 END) = max(CASE WHEN isnan(YR2012) THEN NULL ELSE YR2012 END))) AND (count(CASE WHEN isnan(YR2013) THEN NULL ELSE YR2013 END) = 0 OR (count(CASE WHEN isnan(YR2013) THEN NULL ELSE YR2013 END) = count(*) AND min(CASE WHEN isnan(YR2013) THEN NULL ELSE YR2013 END) = max(CASE WHEN isnan(YR2013) THEN NULL ELSE YR2013 END))) AND (count(CASE WHEN isnan(YR2014) THEN NULL ELSE YR2014 END) = 0 OR (count(CASE WHEN isnan(YR2014) THEN NULL ELSE YR2014 END) = count(*) AND min(CASE WHEN isnan(YR2014) THEN NULL ELSE YR2014 END) = max(CASE WHEN isnan(YR2014) THEN NULL ELSE YR2014 END))) AND (count(CASE WHEN isnan(YR2015) THEN NULL ELSE YR2015 END) = 0 OR (count(CASE WHEN isnan(YR2015) THEN NULL ELSE YR2015 END) = count(*) AND min(CASE WHEN isnan(YR2015) THEN NULL ELSE YR2015 END) = max(CASE WHEN isnan(YR2015) THEN NULL ELSE YR2015 END))) AND (count(CASE WHEN isnan(YR2016) THEN NULL ELSE YR2016 END) = 0 OR (count(CASE WHEN isnan(YR2016) THEN NULL ELSE YR2016 END) = count(*) AND min(CASE WHEN isnan(YR2016) THEN NULL ELSE YR2016 END) = max(CASE WHEN isnan(YR2016) THEN NULL ELSE YR2016 END))) AND (count(CASE WHEN isnan(YR2017) THEN NULL ELSE YR2017 END) = 0 OR (count(CASE WHEN isnan(YR2017) THEN NULL ELSE YR2017 END) = count(*) AND min(CASE WHEN isnan(YR2017) THEN NULL ELSE YR2017 END) = max(CASE WHEN isnan(YR2017) THEN NULL ELSE YR2017 END))) AND (count(CASE WHEN isnan(YR2018) THEN NULL ELSE YR2018 END) = 0 OR (count(CASE WHEN isnan(YR2018) THEN NULL ELSE YR2018 END) = count(*) AND min(CASE WHEN isnan(YR2018) THEN NULL ELSE YR2018 END) = max(CASE WHEN isnan(YR2018) THEN NULL ELSE YR2018 END))) AND (count(CASE WHEN isnan(YR2019) THEN NULL ELSE YR2019 END) = 0 OR (count(CASE WHEN isnan(YR2019) THEN NULL ELSE YR2019 END) = count(*) AND min(CASE WHEN isnan(YR2019) THEN NULL ELSE YR2019 END) = max(CASE WHEN isnan(YR2019) THEN NULL ELSE YR2019 END))) AND (count(CASE WHEN isnan(YR2020) THEN NULL ELSE YR2020 END) = 0 OR (count(CASE WHEN isnan(YR2020) THEN NULL ELSE YR2020 END) = count(*) AND min(CASE WHEN isnan(YR2020) THEN NULL ELSE YR2020 END) = max(CASE WHEN isnan(YR2020) THEN NULL ELSE YR2020 END))) AS identical
FROM indicator_extract GROUP BY economy, series HAVING count(*) > 1
