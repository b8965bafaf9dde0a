${histogram_of poang}
