SELECT layer, gid, x, y FROM boundary_shapes LEFT JOIN shape_measures USING (layer, gid)
