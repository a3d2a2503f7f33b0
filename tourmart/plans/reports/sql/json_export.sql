SELECT bookings.*, serviceName FROM bookings LEFT JOIN services ON serviceid = _idServicio
