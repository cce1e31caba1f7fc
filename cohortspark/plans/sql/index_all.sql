@index_all_rebuilt@
