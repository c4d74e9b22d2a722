-- uses: labelled_maxima
FROM labelled_maxima
