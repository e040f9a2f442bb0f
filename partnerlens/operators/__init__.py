"""Reports, audits and statistics as lazy DataFrame functions."""
