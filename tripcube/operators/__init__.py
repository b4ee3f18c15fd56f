"""Row filters, zone joins, top-k and the cube builders."""
