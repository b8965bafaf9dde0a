${histogram_of fel}
