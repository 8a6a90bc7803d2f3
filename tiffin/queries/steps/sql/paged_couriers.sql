{{stage_couriers}}
